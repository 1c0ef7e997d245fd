"""Where results go: catalog tables, key-value hashes and sets, JDBC tables
and the click topic."""
