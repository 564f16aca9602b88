SELECT * FROM minutes
