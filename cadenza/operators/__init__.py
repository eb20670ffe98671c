"""DataFrame-to-DataFrame operators over the typed catalogue and its logs."""
