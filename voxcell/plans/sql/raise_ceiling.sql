SELECT CellId, z, y, x, FALSE AS added FROM cell_voxels WHERE in_membrane
