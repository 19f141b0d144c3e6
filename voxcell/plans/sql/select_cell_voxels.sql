SELECT CellId, z, y, x, in_nucleus, in_membrane FROM cell_voxels
