SELECT * FROM airport_dim
