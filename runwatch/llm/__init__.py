"""Preparing text corpora for language-model training: filtering, de-duplication, redaction, mixing.

Each module holds one operator.  Operators that judge single texts add one
column to the rows they are given; operators that compare rows return one row
per document.  :mod:`runwatch.llm.queries` applies them to a folder of tables.
"""
