"""Column-to-Column building blocks: text cleaning, stemming, feature hashing."""
