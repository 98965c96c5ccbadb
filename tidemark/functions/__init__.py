"""Column expressions shared by the jobs: parsing, money, coordinates, arrays, tokens, tails, custom functions."""
