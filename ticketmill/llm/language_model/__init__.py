"""A trigram language model stored as sharded Elias-Fano tries."""
