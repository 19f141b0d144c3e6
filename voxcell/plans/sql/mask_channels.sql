SELECT CellId, z, y, x, dna, membrane, structure, brightfield FROM masked
