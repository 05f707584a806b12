SELECT code, transportation_mode FROM mode_dim
