SELECT * FROM fovs
