SELECT * FROM world
