SELECT release_year AS value FROM languages
