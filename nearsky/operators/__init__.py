"""DataFrame-to-DataFrame transformations. They do not read from paths or modify the session config."""
