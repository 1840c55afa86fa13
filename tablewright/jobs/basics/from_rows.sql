SELECT language_name, release_year FROM languages
