"""Defaults of the view pipeline.

These are the settings of the original service: the topic name, the
micro-batch interval, the field separator of a view message and the size of
the served list.
"""

# Topic that carries view messages.
VIEW_TOPIC = "view_doc"
# Micro-batch interval of the streaming jobs, in seconds.
BATCH_SECONDS = 15
# Separator between the document id and the reader in a view message.
SEPARATOR = ";"
# Length of the served pair list and of each neighbour list.
TOP_K = 10

# A reader with more distinct documents than this is split over a grid of
# join tasks in the co-visit self-join (see operators.covisit); one grid cell
# then pairs at most 700 x 700 documents. A task keeps the pairs of its cells in
# memory to count them, so this bounds what one crawler can ask of it.
HOT_READER_DOCUMENTS = 700
