"""Operators that turn crawled pages and documents into training data for language models.

Document tables have an integer ``doc_id`` and ``text``; page tables have an integer ``page_id``,
``url`` and ``html``. All of these are nullable and ids need not be unique: each row is treated as a
separate document or page. Operators that add columns overwrite existing columns of the same name
and pass all others through, regardless of name. Empty input yields empty output.
"""
