SELECT * FROM shapes
