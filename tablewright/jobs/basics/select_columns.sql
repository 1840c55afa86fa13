SELECT firstname, lastname, salary FROM persons
