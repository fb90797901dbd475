"""ML models that complement the neighbour model: latent factors, reranking, genres and segments."""
