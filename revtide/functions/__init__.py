"""Column expressions: revision parsing and minting, JSON record handling."""
