"""Operators that turn a web crawl into training data for language models.

Ingestion: ``warc`` and ``page_diff``. Filtering: ``language``, ``quality``, ``secret_scan`` and ``jaccard``. Retrieval:
``search`` and ``lexical_search``. Token preparation: ``token_counts``, ``prefix_trie``, ``mixing``, ``packing`` and
``token_store``. ``jobs`` applies each of them to a directory of tables. Nothing else in the library depends on this
package.

Unless an operator documents otherwise, null text is treated as an empty string, empty input produces empty output,
and output columns overwrite input columns of the same name.
"""
