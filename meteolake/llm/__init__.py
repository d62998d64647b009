"""Training-data operators: text cleaning, deduplication, tokenising and archiving at corpus scale.

Each module holds one operator with its general interface; :mod:`meteolake.llm.queries`
applies them to a snapshot folder's tables.
"""
