SELECT * FROM csv_loads
