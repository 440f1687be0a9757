SELECT * FROM patterns
