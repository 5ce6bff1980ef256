"""DataFrame-to-DataFrame transformations. These do not read from sources or write to sinks."""
