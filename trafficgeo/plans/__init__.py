"""End-to-end analyses: each reads a folder of tables and returns one lazy DataFrame."""
