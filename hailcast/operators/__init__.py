"""Relational operators over ride tables, each a lazy DataFrame transformation."""
