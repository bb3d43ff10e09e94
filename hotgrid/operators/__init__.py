"""K-means engine and nearest-centre assignment."""
