"""Complete jobs: each takes a session and the folder holding the tables and
returns the result as a DataFrame (nothing is collected)."""
