SELECT * FROM languages WHERE release_year > 2000
