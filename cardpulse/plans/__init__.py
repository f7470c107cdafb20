"""Jobs over a tables folder: each takes (spark, tables) and returns a DataFrame."""
