"""A retailer's warehouse of CRM and ERP data, built with the library.

``feeds``, ``silver_tables`` and ``gold_tables`` define its tables. The other modules hold its jobs: each takes a
session and the folder of the input tables (see ``inputs``), does its work in a new part of the session's shared
folder, and returns its result. A module ``<name>_sql`` states the results of ``<name>`` in plain SQL, for the tests.
"""
