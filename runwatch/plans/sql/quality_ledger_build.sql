SELECT * FROM checks
