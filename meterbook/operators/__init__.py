"""DataFrame transformations. Each processes all accounts in a single query plan."""
