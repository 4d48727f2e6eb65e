-- needs: mapped_holdings, breadth_screen
-- Mapped holdings of managers that pass the breadth screen.
SELECT m.* FROM mapped_holdings m SEMI JOIN breadth_screen b ON b.cik = m.cik AND b.kept
