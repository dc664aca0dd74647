"""DataFrame-to-DataFrame transformations of corpora, feeds, models and documents."""
