"""The analyses as lazy ``DataFrame -> DataFrame`` functions, and ``jobs`` that run them.

``prepare`` parses purchases and reduces the registry; ``analyses`` and
``installments`` hold the business questions; ``profile`` the raw-table
profiles; ``merchants``, ``trends``, ``deliveries``, ``sketches``, ``identity``
and ``models`` the merchant-level, time, delivery, estimate and model
queries; ``batch`` the report run. ``jobs`` reads a data folder and runs one
of them.
"""
