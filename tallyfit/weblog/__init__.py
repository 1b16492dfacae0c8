"""Web server logs: parsing, loading, and reports on traffic, failures and sessions."""
