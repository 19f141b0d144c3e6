SELECT CellId, top, nuc_z, start FROM ceiling_starts
