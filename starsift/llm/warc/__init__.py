"""Web archives in the WARC format (ISO 28500).

``records``  record serialization and parsing
``source``   the Spark data source for reading and writing
``pages``    archiving and listing web pages, with revisit records for duplicate payloads
"""
