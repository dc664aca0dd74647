"""Writers for corpora, prepared tables, batch text folders and document stores."""
