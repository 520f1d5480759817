"""Reading and writing the change log and the layer tables."""
