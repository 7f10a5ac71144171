"""End-to-end jobs over the release tables, one function of ``(spark, data_dir)`` each.

- ``parsed``: the parsed releases (``injections``): counts, park lists, top parks, shared
  parks, per-release and all-time reports, row filters and exports.
- ``raw``: the raw files (``injection_lines``): header-bound ingest, per-file reports, header
  check, field-count quarantine, typed ingest.
- ``combined``: both forms together, and the upsert into one curated record table.
- ``checks``: column profile and the typed read with its quarantine.
- ``estimates``: distinct-count and heavy-hitter estimates with stated error.
- ``quality``: late deliveries, park-name spellings, treatment-date outliers, species per park.
- ``history``, ``trees``: product use, each tree's treatments, and one lasting id per tree.
- ``official``: counts per park of the official list, and likely corrections of other names.
- ``rankings``: the ten most treated parks of a release as they stood at any past moment.
- ``yearly``: the answers, faults and corrected copies of the yearly CSV files on disk.
"""
