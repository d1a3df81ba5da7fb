"""DataFrame-to-DataFrame operators: parsing, volumes, features, quality
checks, profiles, dictionaries and spatial queries."""
