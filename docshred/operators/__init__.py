"""DataFrame operators that work for any layout."""
