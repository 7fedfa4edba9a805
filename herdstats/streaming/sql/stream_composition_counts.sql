-- uses: composition_counts
SELECT dau_id, yr, n_surveys, young, female, male, yf, mf FROM composition_counts
