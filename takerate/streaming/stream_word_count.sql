-- uses: word_count
SELECT word, n FROM word_count WHERE word NOT IN ('a', 'b', 'c')
