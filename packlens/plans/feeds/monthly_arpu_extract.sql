SELECT * EXCLUDE (circle) FROM arpu
