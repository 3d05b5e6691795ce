"""Operators for preparing large text corpora: archives, near-duplicate and passage
removal, quality scoring, text extraction, token counting, decontamination and mixing.

Each module holds one operator; ``jobs`` applies them to tables of documents and pages.
"""
