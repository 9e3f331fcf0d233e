-- uses: symbol_board
SELECT * FROM symbol_board
