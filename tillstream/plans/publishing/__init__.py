"""Publishing real or synthetic sale records to the topic."""
