"""DataFrame transformations shared by batch and streaming jobs.

Most are lazy. Those that detect hot keys or materialize intermediate results to shared storage run jobs eagerly.
"""
