"""Jobs that prepare text for training language models.

Each module holds one operator with its general interface (DataFrame in,
DataFrame out) and a thin query over the shared tables ``documents``, ``pages``
or ``embeddings``. Words are runs of characters other than the six ASCII
white-space characters.
"""
