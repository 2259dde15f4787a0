SELECT email, "birthYear" FROM profiles
