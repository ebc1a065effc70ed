"""Text corpus preprocessing for language model training.

Most operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless stated otherwise:

- null text is treated as empty, and text is never truncated;
- words are delimited by ASCII whitespace;
- every input row produces one output row, including duplicates and rows with a null ``doc_id``;
- other columns pass through, but are overwritten by an output column of the same name;
- empty input produces empty output.
"""
