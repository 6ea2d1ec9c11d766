"""Operators that turn a corpus of documents into training data for language models.

Each operator reads only its documented columns, so extra columns never collide with internal ones.
Inputs may contain duplicate rows and nulls in any column; see each docstring for the behaviour.
"""
