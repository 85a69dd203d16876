"""Definitions of document schemas and the tables that documents are shredded into."""
