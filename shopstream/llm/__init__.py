"""Preparing text corpora for training language models.

Each module is one operator over a DataFrame: repeated passages (``repeats``),
benchmark leaks (``leaks``), BPE (``bpe``), chat formatting (``chat``), URL
filters (``urls``), language identification (``language``), secret scans
(``secrets``), nearest neighbours (``neighbours``), a quality classifier
(``quality``), near duplicates (``near_duplicates``), strings that earlier documents
have (``suffixes``), repair of conversations (``repair``) and matching the tokens of two
tokenizers (``alignment``). ``queries`` applies them to a folder of tables. Nothing else in the library imports this package.
"""
