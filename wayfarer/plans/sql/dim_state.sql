SELECT * FROM state_dim
