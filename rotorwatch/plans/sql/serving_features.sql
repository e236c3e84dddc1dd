SELECT * FROM lake_features
