SELECT missing_column FROM (
    SELECT unnest(['CellId', 'CellIndex', 'FOVId', 'SourceReadPath', 'NucleusSegmentationReadPath',
                   'MembraneSegmentationReadPath', 'ChannelIndexDNA', 'ChannelIndexMembrane',
                   'ChannelIndexStructure', 'ChannelIndexBrightfield',
                   'ChannelIndexNucleusSegmentation', 'ChannelIndexMembraneSegmentation']) AS missing_column)
WHERE missing_column NOT IN (SELECT column_name FROM (DESCRIBE cell_records))
