"""End-to-end jobs: each takes DataFrames (or a folder of tables) and returns DataFrames."""
