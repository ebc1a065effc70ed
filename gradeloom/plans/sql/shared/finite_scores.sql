SELECT DISTINCT model, id, half, score FROM model_scores WHERE isfinite(score)
