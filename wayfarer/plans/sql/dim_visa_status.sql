SELECT code, visa_type FROM visa_dim
