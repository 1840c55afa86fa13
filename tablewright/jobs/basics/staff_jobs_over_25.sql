SELECT name, age, job FROM staff WHERE age > 25
