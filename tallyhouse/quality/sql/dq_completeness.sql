SELECT * EXCLUDE (quality_dimension, severity) FROM quality_validation WHERE quality_dimension = 'COMPLETENESS'
