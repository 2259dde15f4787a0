SELECT customer, score, email, "birthYear" FROM pairs
