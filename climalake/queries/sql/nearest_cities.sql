SELECT * FROM city_neighbours
